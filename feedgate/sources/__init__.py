"""Readers for raw inputs. All use explicit schemas instead of schema inference."""
