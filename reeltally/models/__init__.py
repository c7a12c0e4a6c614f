"""Models trained on the ratings: rating prediction, recommendations, segments and genres."""
