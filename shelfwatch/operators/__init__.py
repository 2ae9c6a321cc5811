"""Domain-independent DataFrame operators that Spark lacks. They avoid sending all rows of a key to a single task."""
