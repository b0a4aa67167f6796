"""Toxicity scoring with weak supervision: labeling functions, a generative label model, and a linear classifier."""
