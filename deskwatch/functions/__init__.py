"""Column expressions: codecs, epochs, amounts and labelled matrices."""
