"""End-to-end pipelines: single-job syncs, multi-job (fleet) syncs, and repairs that copy without listing folders."""
