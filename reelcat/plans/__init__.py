"""Multi-step jobs: refresh, publish, export and snapshot maintenance."""
