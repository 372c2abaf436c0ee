"""Configurable event-driven actions. Actions are built as rows and delivered in a separate step."""
