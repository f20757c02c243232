"""Sources: table loaders, files, literal rows, sequences, Kafka, custom readers."""
