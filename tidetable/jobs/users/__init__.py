"""Jobs that process the stream of user event counts and the user directory."""
