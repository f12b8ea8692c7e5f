"""Dataset definitions for each warehouse layer, and the jobs that build them."""
