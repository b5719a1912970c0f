"""What jobs need from their surroundings: a session, shared folders and threads."""
