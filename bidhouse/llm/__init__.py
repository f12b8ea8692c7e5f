"""Text corpus preparation for language-model training, from web archives to packed token ids.

The rest of the library does not depend on this package.
"""
