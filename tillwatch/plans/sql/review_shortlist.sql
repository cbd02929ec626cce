SELECT * FROM investigation_queue WHERE rank <= 1000
