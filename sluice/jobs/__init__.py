"""End-to-end jobs for the order feed, member uploads, the staff list and table maintenance."""
