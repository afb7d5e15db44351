"""What every job needs from the cluster: a session, files, scratch tables and size checks."""
