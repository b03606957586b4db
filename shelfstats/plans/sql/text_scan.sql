SELECT path, body AS value FROM landed_files WHERE suffix(path, '.txt')
