"""Models trained on the catalogue and listening history."""
