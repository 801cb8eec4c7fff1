"""The bronze layer: land files and store every input in its raw form."""
