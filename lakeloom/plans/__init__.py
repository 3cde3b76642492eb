"""Run specs, the layer runner, run records and gold marts."""
