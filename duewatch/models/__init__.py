"""Predictive models for rejections, time to payment, issue ownership and cash outflow."""
