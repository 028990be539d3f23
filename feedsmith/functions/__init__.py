"""Column builders: native Spark expressions used inside the operators."""
