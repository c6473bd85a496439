"""Column functions: text, strict JSON on VARIANT, flattening, surrogate ids."""
