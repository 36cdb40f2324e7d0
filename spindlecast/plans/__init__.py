"""End-to-end jobs. Each takes its inputs and output paths as arguments, persists its outputs, and is safe to rerun."""
