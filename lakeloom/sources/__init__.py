"""Raw data sources (landing directories, Kafka topics, schema registry) and decoders for each format."""
