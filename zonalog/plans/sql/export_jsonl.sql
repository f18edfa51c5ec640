SELECT * FROM personas_demo
