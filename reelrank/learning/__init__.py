"""Models trained on the log: rating and risk prediction, segmentation and candidate generation."""
