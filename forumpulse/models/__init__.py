"""Models trained on the stored posts and comments."""
