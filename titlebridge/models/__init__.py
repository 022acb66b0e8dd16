"""Models trained on titles, links and clicks (picks). Each model is saved to and loaded from a folder."""
