"""Card processing stages and the skew-resistant operators they are built on."""
