"""The silver layer: cleaned, typed, deduplicated and linked entities."""
