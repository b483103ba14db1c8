"""DataFrame -> DataFrame operators over register members, snapshots and statements."""
