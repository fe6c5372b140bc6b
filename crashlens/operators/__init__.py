"""Generic DataFrame building blocks used by the crash jobs."""
