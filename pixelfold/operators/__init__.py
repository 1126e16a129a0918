"""DataFrame operators for each pipeline stage from images to component scores, with reports."""
