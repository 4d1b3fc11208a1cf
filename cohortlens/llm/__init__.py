"""Jobs that prepare training text for language models, as Spark DataFrame operators."""
