"""Domain operators: DataFrame -> DataFrame functions over stored events."""
