"""Cell-level expressions and schema helpers shared by all operators."""
