"""Statistical modeling jobs based on historical payments."""
