"""Reports on movie ratings: by movie, by year and by genre."""
