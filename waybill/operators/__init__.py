"""DataFrame transformations for decoding, routing, sessionization, manifest matching and batch assembly."""
