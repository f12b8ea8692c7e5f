"""A layered Spark warehouse that loads marketplace CSV feeds into a validated star schema."""

__version__ = "0.1.0"
