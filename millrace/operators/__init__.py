"""Dataset-agnostic `DataFrame -> DataFrame` transformations, parameterized by column name."""
