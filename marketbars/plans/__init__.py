"""Multi-step jobs whose reads, transforms and writes are ordered so they can recover from an interruption."""
