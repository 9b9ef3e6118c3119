"""DataFrame operators over readings and snapshots."""
