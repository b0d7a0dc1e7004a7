"""Column functions: fingerprints, typed JSON access, labels and URLs."""
