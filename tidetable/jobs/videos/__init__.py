"""Jobs that process video plays and their ad impressions."""
