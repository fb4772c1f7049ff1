"""Column functions with the string and number rules of JVM record processing, and
user-defined scalar, table and aggregate functions registered for SQL."""

from sensorflow.functions.strings import (
    java_string_hash, jvm_double_string, narrow_to_int, split_drop_trailing, utf16_length,
)

__all__ = ["java_string_hash", "jvm_double_string", "narrow_to_int", "split_drop_trailing",
           "utf16_length"]
