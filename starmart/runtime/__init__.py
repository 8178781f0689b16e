"""What every job needs from its cluster: a session, a shared folder and concurrent actions."""
