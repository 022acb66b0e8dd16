"""Iterative algorithms on the link graph. Each iteration is written to the shared checkpoint directory."""
