"""Road-traffic analytics on Spark, based on vehicle passages recorded by checkpoint cameras."""

__version__ = "0.1.0"
