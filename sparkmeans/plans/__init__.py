"""Multi-step plans: the iterative fit, whole-file clustering jobs and grouped fits."""
