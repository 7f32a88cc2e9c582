"""DataFrame-to-DataFrame operators. They are independent of storage paths and compose with any Spark code."""
