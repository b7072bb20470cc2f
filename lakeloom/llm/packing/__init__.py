"""Best-fit packing of tokenized documents into training sequences."""
