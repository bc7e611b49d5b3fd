"""Read-only analytics that take DataFrames of posts, comments and scores and return a DataFrame."""
