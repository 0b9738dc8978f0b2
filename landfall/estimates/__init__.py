"""Statistical estimates based on sketches, weighting and lightweight models."""
