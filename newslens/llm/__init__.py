"""Training-data preparation: tokens, duplicates, quality, packing, search and web archives."""
