"""Column functions: JSON field conversion, time arithmetic and text rendering.
All of them are built from Spark SQL expressions and run inside whole-stage
code generation, except the Unicode normalization helper, which Spark SQL lacks."""
