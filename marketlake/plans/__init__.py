"""The jobs of the pipeline, each a composition of DataFrame operators."""
