"""End-to-end jobs that write their output to storage. Each is safe to rerun after an interruption."""
