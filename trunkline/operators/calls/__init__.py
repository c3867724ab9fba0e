"""Call transcription operators: recording discovery, speech-to-text jobs and call analytics."""
