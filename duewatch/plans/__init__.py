"""End-to-end jobs that build and publish reports and maintain tables persisted across runs."""
