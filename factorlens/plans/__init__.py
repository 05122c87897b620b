"""End-to-end jobs: membership, statements, snapshot, screen, overlay and publishing."""
