"""Models trained on bars and job logs."""
