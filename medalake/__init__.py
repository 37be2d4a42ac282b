"""PySpark batch and streaming data lake jobs for athletes and their event results."""

__version__ = "0.1.0"
