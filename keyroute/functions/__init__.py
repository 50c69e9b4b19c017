"""Column functions: labels and formats, the Avro wire codec, order-line parsing."""
