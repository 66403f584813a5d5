"""The nine raw sources and the readers that select their loads for a run."""
