"""Named language models and embedding models that the operators can call."""
