"""Column functions for timestamps and for the JSON and Protobuf wire formats."""
