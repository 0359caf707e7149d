"""Spark jobs for delivery orders and the chats between their customers and couriers."""
