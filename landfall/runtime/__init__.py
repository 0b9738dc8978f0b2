"""Runtime utilities for jobs: session configuration, shared storage and concurrent actions."""
