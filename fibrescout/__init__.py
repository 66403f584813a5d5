"""Find the small and medium companies that a fibre network reaches, with PySpark."""

__version__ = "0.1.0"
